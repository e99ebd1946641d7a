from medtally.cli import main

main()
